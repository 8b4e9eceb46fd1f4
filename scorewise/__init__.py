"""Contact-centre quality analytics on Spark."""
