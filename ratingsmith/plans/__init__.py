"""Jobs: whole-table batch jobs, dashboard page batches and dump conversion."""
