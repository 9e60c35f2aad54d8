"""Generic DataFrame operators. They contain no aviation-specific logic and do not publish tables."""
