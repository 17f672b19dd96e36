"""Machine learning models trained on the event log. Predictive models take a cutoff and never train on later data."""
