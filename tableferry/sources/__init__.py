"""Table sources and targets: file directories, versioned directories, databases and Spark catalogs."""
