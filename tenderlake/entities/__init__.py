"""Entity resolution: identify records that refer to the same agency or purchase."""
