"""Bronze to Silver: typed, validated tables with one row per business key."""
