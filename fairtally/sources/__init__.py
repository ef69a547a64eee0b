"""Sources and sinks: warehouse tables, published results and spreadsheet files."""
