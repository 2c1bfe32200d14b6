from smeltery.cli import main

raise SystemExit(main())
