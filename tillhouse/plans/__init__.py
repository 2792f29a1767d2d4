"""The sales warehouse: cleaning policies, dimensions, facts, aggregates and the job that publishes them."""
