"""Jobs that chain sources, operators, models and sinks."""
