"""Target tables in the Spark catalog or an external relational database."""
