"""Named analytics jobs. Every job is a function ``(spark, root) -> DataFrame``
where ``root`` is the folder holding the input tables."""
