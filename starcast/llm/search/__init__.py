"""Graph-based and exact nearest-neighbour search over ``(vec_id, embedding)`` tables."""
