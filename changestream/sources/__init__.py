"""Readers: topic dumps or Kafka (batch, stream, offset ranges), input tables, the live source table."""
