"""Change-data-capture operators for PySpark: encode, decode, store and rebuild table state from change streams."""
