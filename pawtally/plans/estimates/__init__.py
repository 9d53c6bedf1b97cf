"""Fast approximate aggregations using sketches: compact per-task summaries that merge cheaply."""
