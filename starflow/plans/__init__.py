"""Jobs composed from the operators: batch queries over landed lines, warehouse loads,
load-log views, reports and diagnostics. Each public job takes ``(spark, source_dir)``."""
