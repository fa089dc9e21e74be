"""Components of a fitted model: the feature encoder, boosted trees and hyperparameters."""
