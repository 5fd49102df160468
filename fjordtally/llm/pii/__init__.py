"""PII detection and redaction using regex patterns and a semi-Markov CRF."""
