"""Read inputs and publish results on any file system supported by Spark."""
