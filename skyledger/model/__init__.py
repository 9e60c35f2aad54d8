"""Table schema definitions: columns, types, lengths, defaults and keys."""
