"""The trip pipeline: its models, batch jobs and reports."""
