"""Ready-to-run jobs: each takes a session and a folder of exported tables and returns its result.

A plan binds library functions to their input tables and to the values in ``settings``. Plans that
write data use ``output``, or a scratch directory kept for the lifetime of the application; the
exported tables are never modified. ``sql/`` contains plain SQL equivalents of many plans.
"""
