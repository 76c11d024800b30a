"""Web archives in the WACZ format: ZIP packages of WARC records with an index."""
