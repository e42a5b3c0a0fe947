"""DataFrame operators of the citation graph."""
