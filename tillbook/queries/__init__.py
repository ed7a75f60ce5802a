"""Predefined jobs over a dataset directory (see ``tillbook.sources.dataset``).

Each job takes ``(spark, data_dir)``, returns a DataFrame and leaves the dataset unmodified. Jobs
that write output accept an ``output_dir``, which must be new. If it is omitted, they use a new
directory under ``spark.checkpoint.dir`` and log its path.
"""
