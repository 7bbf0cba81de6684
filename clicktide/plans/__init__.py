"""Lambda architecture pipelines: batch layer, speed layer and the serving views that merge them."""
