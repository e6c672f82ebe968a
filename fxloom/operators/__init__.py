"""DataFrame-to-DataFrame operators of the ingestion, modelling and checks."""
