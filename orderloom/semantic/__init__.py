"""The semantic layer: business measures, defined once and evaluated in any query context."""
