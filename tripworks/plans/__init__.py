"""Trip pipelines and run diagnostics composed from the operators."""
