"""Tables, file layouts and sinks of the pipeline."""
