"""Column-level functions used by the table builders."""
