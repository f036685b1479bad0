"""DataFrame -> DataFrame operators. Each works on a batch DataFrame; the
row-wise ones (parsing, projections, filters) also work on streams."""
