"""Library tests. All notices, agencies and payloads they create are synthetic."""
