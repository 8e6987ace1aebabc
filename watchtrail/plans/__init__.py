"""Named jobs over a folder of landed tables; each takes ``(spark, folder)``.

Parameters have defaults, so every job can also be called with the session
and folder alone.
"""
