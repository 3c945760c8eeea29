"""Jobs: functions of ``(spark, data_dir)`` that wire sources, operators and sinks together.

Every job returns its result as a DataFrame. Jobs that publish output write it under ``output_dir``,
which defaults to a new directory in ``spark.checkpoint.dir``.
"""
