"""Writers for reports, exports and incrementally updated tables."""
