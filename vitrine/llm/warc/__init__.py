"""Web archives in the WARC format: written with revisit records, and read in parallel splits."""
