"""DataFrame-to-DataFrame operators over panels, feeds, documents and series."""
