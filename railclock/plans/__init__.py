"""Ready-made questions and jobs, each a function of a session and a folder of tables.

The folder may hold raw tables or an ingested clean store, and a ``Selection`` narrows it to some
services and years; see ``datasets.tables``. No plan writes into it: those that store something use
the cluster's shared scratch space. To keep their output, call the function from ``jobs`` or
``streaming`` that they wrap with folders of your own.
"""
