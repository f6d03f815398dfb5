"""Writers: the change log, merged state tables, replicas and topic dumps."""
