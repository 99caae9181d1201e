"""Sources and sinks: the survey topic, batch files, requests, the prediction history and models."""
