"""Incremental loads that merge each batch into the lake's tables instead of running a full refresh."""
