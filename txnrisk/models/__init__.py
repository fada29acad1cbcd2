"""Fraud models: boosted trees and graph neural networks."""
