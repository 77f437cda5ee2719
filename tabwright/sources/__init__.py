"""File sources and sinks: CSV folders, whitespace-separated text, archives."""
