"""General building blocks that stay parallel under skew and survive lost executors. They know nothing of transit."""
