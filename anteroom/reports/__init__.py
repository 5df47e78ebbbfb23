"""Reports on stored or published filings, implemented as DataFrame transformations."""
