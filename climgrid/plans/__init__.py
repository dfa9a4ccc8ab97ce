"""Planning of downloads and outputs: requests, manifests, catalog searches, ingest chains."""
