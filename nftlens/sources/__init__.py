"""Inputs and outputs: landed tables, response envelopes, the lake layout and
the marketplace data source."""
