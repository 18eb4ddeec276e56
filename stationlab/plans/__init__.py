"""Named jobs. Each public job takes ``(spark, data_dir)``, reads the tables in
``data_dir`` (``observations``, ``station_coords``, ``station_aliases``,
``compass_points``, ``region_overrides``, ``zone_polygons``) and returns a
DataFrame. Jobs that persist results write under the session's output root
(see :mod:`stationlab.runtime`)."""
