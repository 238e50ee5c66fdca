"""Column-expression helpers shared by the sources and operators."""
