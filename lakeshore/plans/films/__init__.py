"""films package."""
