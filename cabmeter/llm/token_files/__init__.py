"""Binary token storage: boundary encoding (``elias_fano``), single files (``shard``) and directories (``dataset``)."""
