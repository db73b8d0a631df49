"""thoraxkit: Spark jobs for preparing, validating, training on and auditing
multi-label chest X-ray datasets."""
