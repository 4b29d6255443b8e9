"""End-to-end jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

Jobs that save tables write them under a fresh folder of the cluster's shared
checkpoint folder (see :mod:`tablescope.workspace`) unless given ``out_dir``, and
return what they wrote, read back.
"""
