"""Customer segmentation: cluster club members by facility usage."""
