"""Job plans: the layered refresh, exports, incremental maintenance of stored tables."""
