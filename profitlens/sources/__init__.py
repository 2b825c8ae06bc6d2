"""Sources and sinks: staging feeds in, warehouse tables and views out."""
