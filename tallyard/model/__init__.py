"""Table definitions: columns, types, constraints, primary keys and foreign keys."""
