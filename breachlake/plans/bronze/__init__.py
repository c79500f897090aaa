"""Bronze layer: raw records as delivered, typed and with source file lineage."""
