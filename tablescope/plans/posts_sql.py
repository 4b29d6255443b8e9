"""Reference SQL (DuckDB dialect) stating what the message jobs return.

Word lists, the reproducible split, naive Bayes and TF-IDF are restated in SQL
from their definitions; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from tablescope.functions.text import english_stop_words

# White space: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "[ \\t\\n\\r\\f\\v]"


def words_sql(text: str) -> str:
    """Lower-cased ASCII word list of a text expression."""
    return (f"regexp_extract_all(lower(regexp_replace(regexp_replace({text}, '{_WS}', ' ', 'g'), "
            f"'[^A-Za-z ]', '', 'g')), '[a-z]+')")


def terms_sql(text: str) -> str:
    """TF-IDF terms: words of two or more letters that are not stop words."""
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words())
    return f"list_filter({words_sql(text)}, lambda x: length(x) >= 2 and not list_contains([{stop}], x))"


def _bucket(key: str) -> str:
    return f"(('0x' || substr(md5('42:' || {key}::varchar), 1, 8))::bigint % 100)"


# The ten messages with the smallest ids.
FIRST_POSTS_SQL = "select * from posts order by post_id limit 10"

# Labelled and unlabelled messages paired by position in id order.
POSTS_BY_POSITION_SQL = """
select l.position, l.post_id as left_post_id, r.post_id as right_post_id
from (select post_id, row_number() over (order by post_id)::bigint as position from posts) l
join (select post_id, row_number() over (order by post_id)::bigint as position from unlabelled_posts) r
using (position)
"""

# Train/test assignment from the md5 bucket of "42:<post_id>".
POSTS_SPLIT_SQL = f"select post_id, case when {_bucket('post_id')} < 30 then 'test' else 'train' end as split from posts"

# Id and text of the messages labelled 1.
DANGEROUS_POST_TEXTS_SQL = "select post_id, text from posts where target = 1"

# Messages per keyword.
KEYWORD_COUNTS_SQL = "select keyword, count(*)::bigint as n from posts group by keyword"

# Frequency tables of keyword and location.
KEYWORD_LOCATION_COUNTS_SQL = """
select 'keyword' as col_name, keyword as value, count(*)::bigint as n from posts where keyword is not null group by 2
union all
select 'location', location, count(*)::bigint from posts where location is not null group by 2
"""

# Keyword against label.
KEYWORD_LABEL_COUNTS_SQL = """
select keyword, target, count(*)::bigint as n from posts
where keyword is not null and target is not null group by 1, 2
"""

# Text reduced to ASCII letters and spaces.
CLEANED_TEXTS_SQL = "select post_id, regexp_replace(text, '[^A-Za-z ]', '', 'g') as clean from posts"

# White-space-separated tokens of the raw text.
RAW_TOKENS_SQL = "select post_id, regexp_extract_all(text, '[^ \\t\\n\\r\\f\\v]+') as tokens from posts"

# Lower-cased word list and label of each message.
WORD_LISTS_SQL = f"select post_id, {words_sql('text')} as tokens, target as label from posts"

_DOC_WORDS = f"(select distinct post_id, term from (select post_id, unnest({words_sql('text')}) as term from posts))"

# Messages containing each word.
POST_VOCABULARY_SQL = f"select term, count(*)::bigint as doc_freq from {_DOC_WORDS} group by term"

# The 200 most frequent words.
POST_WORD_FREQUENCIES_SQL = f"""
select row_number() over (order by n desc, term)::int as rank, term, n from (
  select term, count(*)::bigint as n from (select unnest({words_sql('text')}) as term from posts) group by term)
order by rank limit 200
"""

# Vocabulary words (in at least five messages) present in each message.
POST_PRESENCE_FEATURES_SQL = f"""
select post_id, term from {_DOC_WORDS}
where term in (select term from {_DOC_WORDS} group by term having count(*) >= 5)
"""

_IDF = f"""
(select term, count(*)::bigint as doc_freq,
        ln((1 + (select count(*) from posts)) / (1 + count(*))) + 1 as idf
 from (select distinct post_id, term from (select post_id, unnest({terms_sql('text')}) as term from posts))
 group by term)
"""

# Smoothed IDF of the terms of the labelled messages.
POST_TFIDF_MODEL_SQL = f"select * from {_IDF}"


def _tfidf_weights(table: str) -> str:
    return f"""
(select post_id, term, raw / sqrt(sum(raw * raw) over (partition by post_id)) as weight from (
   select c.post_id, c.term, c.cnt * m.idf as raw
   from (select post_id, term, count(*) as cnt
         from (select post_id, unnest({terms_sql('text')}) as term from {table}) group by 1, 2) c
   join {_IDF} m using (term)))
"""


# Unit TF-IDF weights of the unlabelled messages.
UNLABELLED_TFIDF_SQL = f"select * from {_tfidf_weights('unlabelled_posts')}"

_CENTROIDS = f"""
(select p.target::int as cluster, w.term, sum(w.weight) / max(c.size) as weight
 from {_tfidf_weights('posts')} w join posts p using (post_id)
 join (select target, count(*) as size from posts group by target) c using (target)
 group by 1, 2)
"""

# Ten heaviest terms of the mean TF-IDF vector of each label.
LABEL_CENTROID_TOP_TERMS_SQL = f"""
select cluster, rank, term, weight from (
  select cluster, term, weight, row_number() over (partition by cluster order by weight desc, term)::int as rank
  from {_CENTROIDS} where weight <> 0)
where rank <= 10
"""

# Nearest label centroid of each unlabelled message.
NEAREST_LABEL_CENTROID_SQL = f"""
with c as {_CENTROIDS},
w as {_tfidf_weights('unlabelled_posts')},
cc as (select cluster, sum(weight * weight) as cc from c group by cluster),
xx as (select post_id, sum(weight * weight) as xx from w group by post_id),
dots as (select w.post_id, c.cluster, sum(w.weight * c.weight) as dot from w join c using (term) group by 1, 2),
d as (select u.post_id, cc.cluster,
             sqrt(greatest(0.0, coalesce(xx.xx, 0.0) - 2 * coalesce(dots.dot, 0.0) + cc.cc)) as distance
      from unlabelled_posts u cross join cc left join xx using (post_id)
      left join dots on dots.post_id = u.post_id and dots.cluster = cc.cluster),
best as (select post_id, min(distance) as best from d group by post_id)
select d.post_id, min(d.cluster)::int as cluster, max(b.best) as distance
from d join best b using (post_id) where d.distance <= b.best + 1e-9 * abs(b.best)
group by d.post_id
"""

_SPLIT_DOCS = f"(select post_id, target as label, {words_sql('text')} as tokens, {_bucket('post_id')} as b from posts)"

_MODEL = f"""
(with train as (select * from {_SPLIT_DOCS} where b >= 30),
 pairs as (select distinct post_id, label, term from (select post_id, label, unnest(tokens) as term from train)),
 cls as (select label, count(*) as nc from train group by label),
 tot as (select sum(nc) as n, count(*) as k from cls),
 vocab as (select term from pairs group by term having count(*) >= 5),
 dftc as (select label, term, count(*) as df from pairs group by label, term)
 select c.label, null::varchar as term, c.nc::bigint as n_docs, (c.nc + 0.5) / (t.n + 0.5 * t.k) as prob
 from cls c, tot t
 union all
 select c.label, v.term, coalesce(d.df, 0)::bigint as n_docs, (coalesce(d.df, 0) + 0.5) / (c.nc + 1) as prob
 from vocab v cross join cls c left join dftc d on d.label = c.label and d.term = v.term)
"""

# Naive Bayes priors and likelihoods on the training split.
DANGER_MODEL_SQL = f"select * from {_MODEL}"


def _predictions(docs: str) -> str:
    return f"""
(with model as {_MODEL},
 lik as (select * from model where term is not null),
 base as (select p.label, ln(p.prob) + coalesce(a.absent, 0) as base from model p
          left join (select label, sum(ln(1 - prob)) as absent from lik group by label) a using (label)
          where p.term is null),
 docs as {docs},
 tp as (select distinct post_id, term from (select post_id, unnest(tokens) as term from docs)),
 present as (select tp.post_id, l.label, sum(ln(l.prob / (1 - l.prob))) as s
             from tp join lik l using (term) group by 1, 2),
 scores as (select d.post_id, b.label, b.base + coalesce(pr.s, 0) as score
            from docs d cross join base b left join present pr on pr.post_id = d.post_id and pr.label = b.label),
 best as (select post_id, max(score) as best from scores group by post_id)
 select s.post_id, max(s.label)::int as prediction from scores s join best b using (post_id)
 where s.score >= b.best - 1e-9 * abs(b.best) group by s.post_id)
"""


_TEST_DOCS = f"(select post_id, label, tokens from {_SPLIT_DOCS} where b < 30)"

# Predicted class of each test-split message beside its label.
HELD_OUT_PREDICTIONS_SQL = f"""
select t.post_id, t.label, p.prediction from {_TEST_DOCS} t join {_predictions(_TEST_DOCS)} p using (post_id)
"""

# Hold-out accuracy per class and overall.
CLASSIFIER_REPORT_SQL = f"""
select label, count(*)::bigint as n, count(*) filter (where label = prediction)::bigint as n_correct,
       count(*) filter (where label = prediction) / count(*) as accuracy
from ({HELD_OUT_PREDICTIONS_SQL}) group by rollup (label)
"""

_UNLABELLED_DOCS = f"(select post_id, {words_sql('text')} as tokens from unlabelled_posts)"

# Class and readable class name of every unlabelled message.
SCORED_UNLABELLED_SQL = f"""
select post_id, prediction,
       case prediction when 1 then 'Dangerous' when 0 then 'Don''t Worry it''s not Dangerous ' else 'Neutral' end
       as label_name
from {_predictions(_UNLABELLED_DOCS)}
"""
