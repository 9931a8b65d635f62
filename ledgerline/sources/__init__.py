"""Sources and sinks: landed tables, headed CSV folders and relational exports."""
