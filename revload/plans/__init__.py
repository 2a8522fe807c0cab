"""Composed plans: the gold model, the full medallion refresh and the
incremental gold refresh."""
