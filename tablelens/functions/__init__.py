"""Column-expression builders shared by the operators. All return Spark ``Column`` objects."""
