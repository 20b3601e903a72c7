"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``weather_docs``, ``sensor_lines``, ``adsb_messages``, ``sbs_lines``).  The
jobs apply the report defaults (report time, thresholds, sensors); the
operators in ``aerowx.operators`` take every one of them as an argument.
"""
