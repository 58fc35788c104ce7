"""Jobs that compose the operators: named queries over a tables folder, ingestion, incremental
loads and the warehouse build."""
