"""Jobs over whole tables: each reads its inputs under a base folder and returns a DataFrame.

Modules group the jobs by domain: ``ratings`` (user-film interactions and
link prediction), ``citations`` (node classification graph), ``collection``
(graph classification), ``specimens`` (gene-network graphs), ``structures``
(molecular structure files) and ``runs`` (run parameters and energy series).
"""
