"""Delay propagation: across an aircraft's legs, to connecting passengers, in taxi queues and between airports."""
