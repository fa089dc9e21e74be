"""Small column expressions that use only built-in Spark functions and trigger no actions."""
